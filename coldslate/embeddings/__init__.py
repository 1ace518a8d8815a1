"""Train item embeddings, pool them into user embeddings, and analyse them."""
