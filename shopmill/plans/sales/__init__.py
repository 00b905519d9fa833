"""Sales analytics: revenue, market baskets, stock cover and customer behaviour."""
