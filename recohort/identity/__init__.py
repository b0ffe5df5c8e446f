"""Identity resolution: cluster linked ids into persons and recover installs for lost users."""
