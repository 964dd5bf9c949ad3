"""Table builds, the warehouse load and the reports, as DataFrame plans."""
