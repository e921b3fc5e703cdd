"""Credit-risk business rules, implemented as DataFrame transformations."""
