"""Ready-made reports and jobs built from the operators."""
