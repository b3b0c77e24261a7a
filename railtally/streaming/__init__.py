"""Tables updated incrementally from streams of tickets, drafts and timetable changes."""
