"""Build the object catalog from orbital element files and generate catalog reports."""
