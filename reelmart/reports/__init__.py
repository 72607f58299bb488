"""Marketing reports on videos, channels, audiences and the pages that embed the player."""
