"""Graph algorithms over links. Each link is an edge between the record ids ``pk`` and ``other_pk``."""
