"""What every job needs around its plan: a session, shared files, scratch space and concurrent actions."""
