SELECT namespace, label, description, type
FROM namespace_labels
