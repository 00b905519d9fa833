"""Product catalogue jobs: cleaning, merging, prices, categories and stock."""
