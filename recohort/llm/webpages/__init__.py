"""Main text extraction for web pages, using a graphical model over their DOM trees."""
