SELECT * FROM delivered_states
