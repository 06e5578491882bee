"""What every job needs from its surroundings: a session, settings, files, scratch space and threads."""
