"""Writers: the ordered text report, CSV export and result tables."""
