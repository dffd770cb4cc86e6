"""DataFrame-to-DataFrame steps: pages, merge, graphs, profiles, delivery, search."""
