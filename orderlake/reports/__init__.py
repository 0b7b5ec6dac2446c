"""Revenue, customer and catalogue reports, implemented as DataFrame transformations."""
