"""Identity resolution: map app users to persons and to broader clusters of linked users."""
