"""What every job needs from its surroundings: a session, paths, and a folder that all executors share."""
