"""Reading the book and the raw inputs, and keeping versioned snapshots."""
