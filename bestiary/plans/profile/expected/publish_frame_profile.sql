WITH creature AS (${_first_generation})
${_frame_profile}
