"""The visit timeline, combining visits from both feeds with their doses and infection tests."""
