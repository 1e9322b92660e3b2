"""Named jobs: each reads the input tables under a folder and returns one result DataFrame."""
