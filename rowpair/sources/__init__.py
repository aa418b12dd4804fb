"""Where lines come from: CSV folders on a file system, or a catalogue of tables."""
