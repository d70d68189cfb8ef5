"""DataFrame-to-DataFrame transformations of the card-usage model."""
