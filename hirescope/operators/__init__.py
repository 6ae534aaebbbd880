"""DataFrame operators: relational building blocks, sketches, similarity and graph jobs."""
