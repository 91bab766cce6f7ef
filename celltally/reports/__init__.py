"""Reports over the archive and the stored topic."""
