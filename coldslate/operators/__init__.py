"""DataFrame operators over slates, catalogues and examples."""
