"""End-to-end jobs built from the operators, and runnable queries over a raw folder."""
