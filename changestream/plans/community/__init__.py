"""Analysis of users, pages and their relationships."""
