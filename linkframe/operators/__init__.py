"""Record linkage stages, implemented as DataFrame transformations."""
