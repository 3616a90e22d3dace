"""Find related tables based on query co-occurrence and shared users."""
