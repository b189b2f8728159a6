"""DataFrame transformations that turn raw notes and documents into datasets and training examples."""
