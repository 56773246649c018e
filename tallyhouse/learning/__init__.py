"""Machine learning jobs. All are deterministic and independent of input row order."""
