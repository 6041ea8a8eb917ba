"""DataFrame-to-DataFrame operators: cleaning, hierarchy, features, model, similarity."""
