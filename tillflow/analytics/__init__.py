"""Reports implemented as DataFrame transformations. Inputs must be valid events unless noted."""
