"""DataFrame-to-DataFrame transformations; each job composes these."""
