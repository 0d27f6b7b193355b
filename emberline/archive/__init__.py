"""Maintenance jobs for the detection archive and the county table it depends on."""
