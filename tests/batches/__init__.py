"""Test that large search batches return exact hits without shuffling or buffering all matches."""
