"""Reports and consumer tables over the silver frames, as DataFrame plans."""
