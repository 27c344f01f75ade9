"""Jobs: one function per report or pipeline, taking a session and a data folder."""
