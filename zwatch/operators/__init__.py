"""DataFrame-in, DataFrame-out building blocks shared by every domain."""
