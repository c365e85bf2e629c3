"""DataFrame-in, DataFrame-out building blocks, independent of any film schema."""
