"""DataFrame transformations for rainfall, tide and flood risk analytics."""
