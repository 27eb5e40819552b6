"""Reports on the current fleet: installed software and patch status."""
