"""Input tables and how they are read: landings, typed snapshot rows, feed polls, landed CSV and JSON files."""
