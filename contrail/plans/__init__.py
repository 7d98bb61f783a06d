"""Named jobs: each binds operators to the tables of one folder."""
