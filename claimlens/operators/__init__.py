"""DataFrame operators: event handling, flattening, folds and temporal joins."""
