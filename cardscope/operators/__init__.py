"""Generic DataFrame operators, independent of the card and purchase domain."""
