"""DataFrame operators: layout normalisation, staging, quality rules,
ranking, the current-member dimension, redemptions, reports and sketches."""
