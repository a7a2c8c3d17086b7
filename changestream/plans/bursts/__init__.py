"""Analysis of edit bursts and flagged users."""
