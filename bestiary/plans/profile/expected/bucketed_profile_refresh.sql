${publish_frame_profile}
