"""Writers for destinations other than files and catalog tables."""
