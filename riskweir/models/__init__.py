"""Models trained on payment data: factor weights, a classifier, peer groups, anomaly detection and rules."""

# An effectively unlimited iteration cap, so that only the convergence tolerance stops a fit.
UNLIMITED_ITERATIONS = 2**31 - 1
