"""What a task does with one bounded piece of its partition."""
