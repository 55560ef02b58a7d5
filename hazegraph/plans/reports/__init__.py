"""Air-quality reports at city, country and global level."""
