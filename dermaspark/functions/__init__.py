"""Column-level building blocks: text cleaning, hashing encoder, strict JSON."""
