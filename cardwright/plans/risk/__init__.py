"""Payment fraud and error detection, and audit sampling."""
