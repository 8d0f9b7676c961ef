"""Landing-area listing, loader patterns and the scans that stage landed files."""
