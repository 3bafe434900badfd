"""Jobs taking a session and a table folder, one per query, and the end-to-end prediction run."""
