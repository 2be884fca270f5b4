"""End-to-end jobs: each reads the landed tables under a root folder."""
