-- same as: session_tail
