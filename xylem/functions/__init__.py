"""Column-level building blocks: text cleaning, number parsing, equations."""
