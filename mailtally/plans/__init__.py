"""Job logic as DataFrame-to-DataFrame transformations. These modules do not reference storage locations."""
