"""DataFrame-to-DataFrame operators: profiling, validation, inputs, encoding, collections, search."""
