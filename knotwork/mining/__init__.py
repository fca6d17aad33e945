"""Pattern mining over property and class usage."""
