${position_weights}
