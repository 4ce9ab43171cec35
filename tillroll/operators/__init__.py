"""DataFrame-to-DataFrame operators over raw lines and the star schema."""
