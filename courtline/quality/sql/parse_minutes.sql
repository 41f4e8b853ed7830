SELECT src_seq, mins, mins_form, minutes_played FROM $typed_player_lines
